-- export_encoded_csv: reference result in DuckDB SQL over the survey tables.
SELECT * FROM coded_responses
