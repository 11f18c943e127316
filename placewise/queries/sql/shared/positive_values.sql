-- uses: typed_panel, measure_names
SELECT *, measure_name IN ('reproduction_rate', 'positive_rate', 'tests_per_case') AS is_rate
FROM (UNPIVOT typed_panel ON COLUMNS(* EXCLUDE (iso_code, continent, location, date, population))
      INTO NAME measure_name VALUE value)
WHERE value > 0 AND date IS NOT NULL AND measure_name IN (FROM measure_names)
