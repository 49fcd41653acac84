SELECT path, file_name, length, timezone('UTC', modified) AS modified FROM store_files
WHERE path = '/data/dumps/store/' || file_name
