-- The links whose ends no chain of shorter links joins within 1.2 times their length.
WITH RECURSIVE detours(a, b, node, length_m, metres) USING KEY (a, b, node) AS (
    SELECT a, b, a, length_m, 0::BIGINT FROM line_links
    UNION ALL
    SELECT d.a, d.b, step.b, d.length_m, min(d.metres + step.length_m)
    FROM detours d
    JOIN line_links step ON step.a = d.node AND step.length_m < d.length_m
    LEFT JOIN recurring.detours known ON known.a = d.a AND known.b = d.b AND known.node = step.b
    WHERE d.metres + step.length_m <= coalesce(known.metres - 1, 1.2 * d.length_m)
    GROUP BY ALL
)
SELECT * FROM line_links ANTI JOIN (SELECT a, b FROM detours WHERE node = b) USING (a, b)
