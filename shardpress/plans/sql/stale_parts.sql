WITH
-- include: latest_ok
SELECT d.path, regexp_replace(d.file_name, '-part-[0-9]{5}$', '') AS shard_key, l.n_parts,
       CASE WHEN regexp_matches(d.file_name, '-part-[0-9]{5}$') THEN 'extra_part' ELSE 'single_name' END AS reason
FROM direct d JOIN latest_ok l ON l.shard_key = regexp_replace(d.file_name, '-part-[0-9]{5}$', '')
WHERE NOT EXISTS (SELECT 1 FROM expected_names e WHERE e.shard_key = l.shard_key AND e.expected_name = d.file_name)
