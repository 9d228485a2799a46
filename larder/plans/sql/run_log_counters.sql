-- uses: counters_by_type
SELECT coalesce(sum(COLUMNS(* EXCLUDE (data_type_norm))), 0)::BIGINT FROM counters_by_type
