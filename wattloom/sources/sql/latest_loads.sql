SELECT region, ts, arg_max(load_mw, row_id) AS load_mw FROM load_history WHERE isfinite(load_mw) GROUP BY ALL
