-- uses: custody_legs
SELECT site_id, leg, count(*) AS dated_rows, count(*) FILTER (days < 0) AS backwards,
       median(days) FILTER (days >= 0) AS median_days,
       (max(days) FILTER (days >= 0))::INT AS max_days
FROM custody_legs
GROUP BY ALL
