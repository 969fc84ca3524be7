-- Every record of a listed file, as a map from column name to text.
SELECT line_id, file_id, len(written) AS field_count, map(header, list_resize(fields, len(header))) AS record
FROM (
    SELECT
        *,
        string_split(header_line, ',') AS header,
        regexp_extract_all(',' || regexp_replace(line_text, '\r$', ''), ',((?:"(?:[^"]|"")*")?[^,]*)', 1) AS written,
        [
            CASE WHEN field NOT IN ({{null_tokens}}) THEN field END
            FOR field IN [
                IF(text[1] = '"', replace(regexp_replace(text, '^"((?:[^"]|"")*)"', '\1'), '""', '"'), text)
                FOR text IN written
            ]
        ] AS fields
    FROM extract_lines JOIN extract_files USING (file_id)
    WHERE line_text NOT IN ('', chr(13))
)
