-- uses: collect_wait_times as wait_times, register_rides as rides, daily_report
SELECT * FROM daily_report
