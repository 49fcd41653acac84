responses AS (
  SELECT url, fetched_at, status, content_type, body,
         lower(nullif(regexp_extract(content_type, '(?i)charset\s*=\s*["'']?([^"'';\s,]+)', 1), '')) AS charset
  FROM index_pages
),
byte_text AS (
  SELECT url, fetched_at, charset,
         CASE WHEN coalesce(charset, 'utf-8') IN ('utf-8', 'utf8', 'us-ascii', 'ascii') THEN try(decode(body))
              WHEN charset IN ('iso-8859-1', 'iso8859-1', 'iso_8859-1', 'latin1', 'latin-1', 'l1', 'windows-1252', 'cp1252', 'x-cp1252') THEN
                array_to_string(list_transform(range(octet_length(body)), lambda i:
                  CASE WHEN charset IN ('windows-1252', 'cp1252', 'x-cp1252')
                            AND ('0x' || substr(hex(body), 2 * i + 1, 2))::INTEGER BETWEEN 128 AND 159
                       THEN substr('€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ', ('0x' || substr(hex(body), 2 * i + 1, 2))::INTEGER - 127, 1)
                       ELSE chr(('0x' || substr(hex(body), 2 * i + 1, 2))::INTEGER) END), '')
         END AS text
  FROM responses WHERE status = 200
),
pieces AS (
  SELECT url, fetched_at, string_split(text, chr(10)) AS parts FROM byte_text WHERE text IS NOT NULL
),
numbered AS (
  SELECT url, fetched_at, unnest(range(len(parts))) AS i, parts FROM pieces
),
listing AS (
  SELECT url, fetched_at, CAST(i AS BIGINT) AS line_no,
         CASE WHEN suffix(parts[i + 1], chr(13)) THEN left(parts[i + 1], length(parts[i + 1]) - 1) ELSE parts[i + 1] END AS line
  FROM numbered
  WHERE NOT (i = len(parts) - 1 AND parts[i + 1] = '')
),
full_match AS (
  SELECT url, fetched_at, line_no, line,
         regexp_extract(line, '^(?s:<a href="([a-z]+wiki-latest-pages-articles[0-9]+.xml-[0-9p]+.bz2)".*</a>.* (\d+))$', 1) AS name,
         TRY_CAST(regexp_extract(line, '^(?s:<a href="([a-z]+wiki-latest-pages-articles[0-9]+.xml-[0-9p]+.bz2)".*</a>.* (\d+))$', 2) AS BIGINT) AS size_bytes
  FROM listing
  WHERE regexp_full_match(line, '(?s)<a href="([a-z]+wiki-latest-pages-articles[0-9]+.xml-[0-9p]+.bz2)".*</a>.* (\d+)')
),
manifest AS (
  SELECT name, left(name, length(name) - 4) AS shard_key,
         arg_max(struct_pack(v := size_bytes), (fetched_at, line_no, url)).v AS size_bytes,
         arg_max(url, (fetched_at, line_no, url)) AS url,
         arg_max(fetched_at, (fetched_at, line_no, url)) AS fetched_at,
         arg_max(line_no, (fetched_at, line_no, url)) AS line_no
  FROM full_match GROUP BY name
)
