WITH $staged
SELECT latitude_state, longitude_state, count(*) AS staged_rows FROM parsed GROUP BY ALL
