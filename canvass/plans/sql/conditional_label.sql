-- conditional_label: reference result in DuckDB SQL over the survey tables.
SELECT gender, CASE WHEN gender = 0 THEN 'female' ELSE 'male' END AS gender_label FROM coded_responses
