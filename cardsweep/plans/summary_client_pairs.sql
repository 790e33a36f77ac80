-- Listed client ids paired with listed names by position, up to the shorter list.
WITH l AS (
    SELECT report_id, month_year, CASE WHEN client_ids LIKE '%,' THEN string_split(client_ids, ',')[1:len(string_split(client_ids, ',')) - 1] ELSE string_split(client_ids, ',') END AS ids, CASE WHEN client_names LIKE '%,' THEN string_split(client_names, ',')[1:len(string_split(client_names, ',')) - 1] ELSE string_split(client_names, ',') END AS names
    FROM report_summaries WHERE client_ids IS NOT NULL AND client_names IS NOT NULL
), e AS (SELECT report_id, month_year, ids, names, unnest(range(1, least(len(ids), len(names)) + 1)) AS position FROM l)
SELECT report_id, month_year, CAST(position AS INTEGER) AS position, ids[position] AS client_id, names[position] AS client_name
FROM e
