"""DuckDB reference query for the file inventory. File decoding has no SQL equivalent."""

ROUTE_SOURCE_FILES = """
SELECT file_id, source_order,
    CASE lower(right(path, 4)) WHEN '.csv' THEN 'csv' WHEN '.ods' THEN 'ods' END AS file_format,
    octet_length(content) AS size_bytes,
    CASE
        WHEN source_order IS NULL THEN 'unknown_service'
        WHEN content IS NULL THEN 'no_content'
        WHEN file_format IS NULL THEN 'unsupported_format'
        ELSE 'ready'
    END AS status,
    CASE WHEN content IS NULL THEN file_id
        ELSE min(file_id) OVER (PARTITION BY service, area_id, content) END AS first_file_id
FROM source_files LEFT JOIN service_catalog USING (service)
"""
