WITH landed AS (SELECT topic, partition, "offset", count(*) AS n FROM topic_log GROUP BY ALL),
numbered AS (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") AS run FROM landed)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, CAST(sum(n - 1) AS BIGINT) AS copies
FROM numbered GROUP BY topic, partition, run
