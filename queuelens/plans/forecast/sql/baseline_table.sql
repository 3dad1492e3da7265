-- uses: split_features
SELECT ride_id, hour, dayofweek, count(*) AS n_rows, avg(wait_time) AS mean_wait,
    (SELECT avg(wait_time) FROM split_features WHERE split = 'train') AS global_mean
FROM split_features
WHERE split = 'train'
GROUP BY ride_id, hour, dayofweek
