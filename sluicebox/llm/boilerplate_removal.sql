WITH numbered AS (
    SELECT row_number() OVER () AS row_no, doc_id, source,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT row_no, doc_id, source, position, line,
           trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT *, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS position
          FROM numbered)
), judged AS (
    SELECT *, content IN (SELECT content FROM lines WHERE content <> ''
                          GROUP BY content HAVING count(DISTINCT [source]) >= 5) AS goes
    FROM lines
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '') AS text,
       count(*)::INTEGER AS n_lines,
       coalesce(list(position::INTEGER ORDER BY position) FILTER (goes), []) AS removed_lines
FROM judged
GROUP BY row_no, doc_id
