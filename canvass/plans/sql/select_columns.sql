-- select_columns: reference result in DuckDB SQL over the survey tables.
SELECT occupation, gender FROM coded_responses
