SELECT from_station, to_station, count(*) AS n_hops, count(DISTINCT feed) AS n_feeds, min(run_s) AS min_run_s,
       quantile_disc(run_s, 0.5) AS median_run_s, max(run_s) AS max_run_s
FROM timed_hops
WHERE run_s >= 0
GROUP BY ALL
