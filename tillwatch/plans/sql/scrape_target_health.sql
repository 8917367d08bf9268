-- 1/0 per distinct scrape (job, instance, ts); copies that disagree give 0.
SELECT job, instance, ts, CAST(min(CASE WHEN ok THEN 1 ELSE 0 END) AS INTEGER) AS up
FROM scrapes GROUP BY job, instance, ts
