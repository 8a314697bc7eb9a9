SELECT ts FROM dim_time ORDER BY ts DESC
