"""DuckDB SQL equivalent of the final topic archive report in :mod:`pedalgrid.streaming.ingest`."""

TOPIC_ARCHIVE = """
WITH archived AS (
    SELECT topic, partition_no, offset_no, ts, count(*) AS copies,
           lead(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS next_offset
    FROM topic_messages GROUP BY topic, partition_no, offset_no, ts
)
SELECT topic, partition_no, sum(copies)::BIGINT AS deliveries, count(*) AS messages, min(offset_no) AS first_offset,
       max(offset_no) AS last_offset, count(*) FILTER (next_offset - 1 > offset_no) AS gaps, max(ts) AS last_ts
FROM archived GROUP BY ALL
"""
