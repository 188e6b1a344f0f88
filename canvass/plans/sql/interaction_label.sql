-- interaction_label: reference result in DuckDB SQL over the survey tables.
SELECT work_interest, family_history, (CASE WHEN work_interest = 1 THEN 'No Interest' WHEN work_interest = 2 THEN 'Maybe Interest' ELSE 'Interest' END || ' & ' || CASE WHEN family_history = 1 THEN 'Family History' ELSE 'No Family History' END) AS interaction FROM coded_responses
