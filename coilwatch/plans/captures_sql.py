"""DuckDB reference queries for the capture jobs. Not intended to run at scale."""

WITH_CAPTURES = r"""
WITH placed AS (
    SELECT file_path, strlen(content) AS file_size, string_split(file_path, '/') AS parts, parts[-2] AS fault_subclass,
        CASE WHEN len(parts) = 3 AND parts[1] = 'transient disturbances' THEN 'transient_disturbance'
            WHEN len(parts) = 4 AND parts[1] = 'internal faults' THEN 'internal_fault' END AS fault_category,
        CASE WHEN len(parts) = 3 OR parts[2] = 'power transformer internal faults' THEN 'power_transformer'
            WHEN parts[2] = 'ispar series transformer internal faults' THEN 'ispar_series'
            WHEN parts[2] = 'ispar exciting transformer internal faults' THEN 'ispar_exciting' END AS transformer_type
    FROM capture_files),
registry AS (
    SELECT file_path, transformer_type, p.fault_category,
        coalesce(c.fault_class, if(p.fault_category = 'internal_fault', fault_subclass, array_to_string([
            upper(run[1]) || lower(run[2:])
            FOR run IN regexp_extract_all(replace(fault_subclass, ' ', '_'), '\pL+|\PL')], ''))) AS fault_class,
        fault_subclass, file_size
    FROM placed p LEFT JOIN class_folders c ON c.folder = fault_subclass AND c.fault_category = p.fault_category
    WHERE p.fault_category IS NOT NULL AND transformer_type IS NOT NULL AND fault_subclass != ''
        AND ends_with(file_path, '.txt')),
texts AS (
    SELECT file_path,
        [l FOR l IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
            IF trim(l, ' ') != ''] AS lines
    FROM capture_files),
samples AS (
    SELECT file_path, place, [
        if(regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(f AS DOUBLE)),
            try_cast(f AS DOUBLE), NULL) FOR f IN string_split(line, ',')] AS fields
    FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts)),
verdicts AS (
    SELECT file_path, count(place) AS samples,
        CASE WHEN count(place) = 0 THEN 'empty' WHEN bool_or(len(fields) != 4) THEN 'columns'
            WHEN bool_or(list_count(fields) < 4) THEN 'missing' WHEN bool_or(falls) THEN 'time_order'
            ELSE 'ok' END AS verdict
    FROM capture_files LEFT JOIN (
        SELECT *, fields[1] < lag(fields[1]) OVER (PARTITION BY file_path ORDER BY place) AS falls FROM samples
    ) USING (file_path) GROUP BY file_path),
usable AS (SELECT file_path FROM verdicts WHERE verdict = 'ok' AND samples >= 4)
"""

REGISTRY = f"{WITH_CAPTURES} SELECT * FROM registry"

POWER_TRANSFORMER_FAULTS = f"""{REGISTRY}
WHERE fault_category = 'internal_fault' AND transformer_type = 'power_transformer'"""

VERDICTS = (
    f"{WITH_CAPTURES} SELECT *, abs(samples - 726) > 10 AS length_warning FROM verdicts"
)

INVENTORY = f"""{WITH_CAPTURES}
SELECT count(*) AS total_files, count(*) FILTER (fault_category = 'internal_fault') AS internal_faults,
    count(*) FILTER (fault_category = 'transient_disturbance') AS transient_disturbances,
    count(*) FILTER (transformer_type = 'ispar_exciting') AS ispar_exciting,
    count(*) FILTER (transformer_type = 'ispar_series') AS ispar_series,
    count(*) FILTER (transformer_type = 'power_transformer') AS power_transformer,
    (SELECT count(DISTINCT dataset_name) FROM telemetry_readings) AS series,
    (SELECT count(*) FROM telemetry_readings) AS readings
FROM registry"""

PATH_TAGS = """
SELECT file_path,
    CASE WHEN file_path ILIKE '%ispar exciting%' THEN 'ispar_exciting'
        WHEN file_path ILIKE '%ispar series%' THEN 'ispar_series' ELSE 'power_transformer' END AS transformer_type,
    if(file_path ILIKE '%internal faults%', 'internal_fault', 'transient_disturbance') AS fault_category
FROM capture_files"""

LABEL_CODES = f"""{WITH_CAPTURES}
SELECT target, value, (row_number() OVER (PARTITION BY target ORDER BY value) - 1)::INT AS code, count(*) AS captures
FROM (FROM registry JOIN usable USING (file_path))
    UNPIVOT (value FOR target IN (fault_class, transformer_type, fault_category))
GROUP BY target, value"""
