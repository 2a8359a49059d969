"""DuckDB SQL queries for the reports that ingest line-oriented and JSON files."""

_LINES = r"""(
    SELECT file_id, file_name, kind, generate_subscripts(lines, 1)::INT AS line_no,
        unnest(lines) AS line
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM lab_files))"""

READ_LABEL_LOG = f"""
WITH parsed AS (
    SELECT *, [try_cast(regexp_extract(trim(field, ' '), '^[0-9]{{1,10}}$') AS BIGINT)
        FOR field IN string_split(line, ',')] AS fields
    FROM {_LINES} WHERE kind = 'label_log')
SELECT file_id, split_part(file_name, '-', 1) AS run_stamp, line_no,
    'ns' || generate_subscripts(fields[3:], 1) AS node, to_timestamp(fields[1]) AS ts,
    fields[2] AS num_users, unnest(fields[3:])::INT AS ddos
FROM parsed
WHERE len(fields) IN (3, 4) AND list_count(fields) = len(fields) AND list_max(fields[3:]) <= 1"""

READ_QUERY_LIST = f"""
SELECT file_id, file_name, line_no, trim(fields[1], ' ') AS qname, trim(fields[2], ' ') AS qtype
FROM (SELECT *, string_split(line, chr(9)) AS fields FROM {_LINES} WHERE kind = 'query_list')
WHERE len(fields) = 2 AND qname <> '' AND qtype <> ''"""

REGISTER_TASK_DESCRIPTORS = """
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM lab_files WHERE kind = 'descriptor'),
newest AS (
    SELECT doc ->> 'id' AS task, doc ->> 'dockerimage' AS dockerimage, doc ->> 'mem' AS mem,
        doc ->> 'sla' AS sla, doc ->> 'nodename' AS nodename, doc ->> 'nodetype' AS nodetype,
        try_cast(doc ->> 'notmetered' AS BOOLEAN) AS notmetered,
        from_json(doc -> 'arguments', '["VARCHAR"]') AS arguments,
        coalesce(json_array_length(doc, '$.volumes'), 0)::INT AS volume_count, file_id
    FROM documents
    WHERE json_type(doc, '$.id') = 'VARCHAR' AND json_type(doc, '$.dockerimage') = 'VARCHAR'
        AND task <> '' AND dockerimage <> '' AND regexp_full_match(mem, '[0-9]{1,9}')
    QUALIFY row_number() OVER (PARTITION BY task ORDER BY modified_at DESC, file_id DESC) = 1)
SELECT * FROM newest
UNION ALL
SELECT task, dockerimage, mem, sla, nodename, nodetype, notmetered, arguments,
    coalesce(len(volumes), 0)::INT, NULL
FROM tasks ANTI JOIN newest USING (task)"""
