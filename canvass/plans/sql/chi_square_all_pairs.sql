-- chi_square_all_pairs: reference result in DuckDB SQL over the survey tables.
WITH cells AS (SELECT 'gender' AS column_a, 'self_employed' AS column_b, CAST(gender AS INTEGER) AS a, CAST(self_employed AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE gender IS NOT NULL AND self_employed IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'gender' AS column_a, 'family_history' AS column_b, CAST(gender AS INTEGER) AS a, CAST(family_history AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE gender IS NOT NULL AND family_history IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'gender' AS column_a, 'treatment' AS column_b, CAST(gender AS INTEGER) AS a, CAST(treatment AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE gender IS NOT NULL AND treatment IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'gender' AS column_a, 'days_indoors' AS column_b, CAST(gender AS INTEGER) AS a, CAST(days_indoors AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE gender IS NOT NULL AND days_indoors IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'gender' AS column_a, 'growing_stress' AS column_b, CAST(gender AS INTEGER) AS a, CAST(growing_stress AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE gender IS NOT NULL AND growing_stress IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'gender' AS column_a, 'changes_habits' AS column_b, CAST(gender AS INTEGER) AS a, CAST(changes_habits AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE gender IS NOT NULL AND changes_habits IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'gender' AS column_a, 'mental_health_history' AS column_b, CAST(gender AS INTEGER) AS a, CAST(mental_health_history AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE gender IS NOT NULL AND mental_health_history IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'gender' AS column_a, 'mood_swings' AS column_b, CAST(gender AS INTEGER) AS a, CAST(mood_swings AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE gender IS NOT NULL AND mood_swings IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'gender' AS column_a, 'coping_struggles' AS column_b, CAST(gender AS INTEGER) AS a, CAST(coping_struggles AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE gender IS NOT NULL AND coping_struggles IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'gender' AS column_a, 'work_interest' AS column_b, CAST(gender AS INTEGER) AS a, CAST(work_interest AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE gender IS NOT NULL AND work_interest IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'gender' AS column_a, 'social_weakness' AS column_b, CAST(gender AS INTEGER) AS a, CAST(social_weakness AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE gender IS NOT NULL AND social_weakness IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'gender' AS column_a, 'mental_health_interview' AS column_b, CAST(gender AS INTEGER) AS a, CAST(mental_health_interview AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE gender IS NOT NULL AND mental_health_interview IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'gender' AS column_a, 'care_options' AS column_b, CAST(gender AS INTEGER) AS a, CAST(care_options AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE gender IS NOT NULL AND care_options IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'self_employed' AS column_a, 'family_history' AS column_b, CAST(self_employed AS INTEGER) AS a, CAST(family_history AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE self_employed IS NOT NULL AND family_history IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'self_employed' AS column_a, 'treatment' AS column_b, CAST(self_employed AS INTEGER) AS a, CAST(treatment AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE self_employed IS NOT NULL AND treatment IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'self_employed' AS column_a, 'days_indoors' AS column_b, CAST(self_employed AS INTEGER) AS a, CAST(days_indoors AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE self_employed IS NOT NULL AND days_indoors IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'self_employed' AS column_a, 'growing_stress' AS column_b, CAST(self_employed AS INTEGER) AS a, CAST(growing_stress AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE self_employed IS NOT NULL AND growing_stress IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'self_employed' AS column_a, 'changes_habits' AS column_b, CAST(self_employed AS INTEGER) AS a, CAST(changes_habits AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE self_employed IS NOT NULL AND changes_habits IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'self_employed' AS column_a, 'mental_health_history' AS column_b, CAST(self_employed AS INTEGER) AS a, CAST(mental_health_history AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE self_employed IS NOT NULL AND mental_health_history IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'self_employed' AS column_a, 'mood_swings' AS column_b, CAST(self_employed AS INTEGER) AS a, CAST(mood_swings AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE self_employed IS NOT NULL AND mood_swings IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'self_employed' AS column_a, 'coping_struggles' AS column_b, CAST(self_employed AS INTEGER) AS a, CAST(coping_struggles AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE self_employed IS NOT NULL AND coping_struggles IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'self_employed' AS column_a, 'work_interest' AS column_b, CAST(self_employed AS INTEGER) AS a, CAST(work_interest AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE self_employed IS NOT NULL AND work_interest IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'self_employed' AS column_a, 'social_weakness' AS column_b, CAST(self_employed AS INTEGER) AS a, CAST(social_weakness AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE self_employed IS NOT NULL AND social_weakness IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'self_employed' AS column_a, 'mental_health_interview' AS column_b, CAST(self_employed AS INTEGER) AS a, CAST(mental_health_interview AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE self_employed IS NOT NULL AND mental_health_interview IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'self_employed' AS column_a, 'care_options' AS column_b, CAST(self_employed AS INTEGER) AS a, CAST(care_options AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE self_employed IS NOT NULL AND care_options IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'family_history' AS column_a, 'treatment' AS column_b, CAST(family_history AS INTEGER) AS a, CAST(treatment AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE family_history IS NOT NULL AND treatment IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'family_history' AS column_a, 'days_indoors' AS column_b, CAST(family_history AS INTEGER) AS a, CAST(days_indoors AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE family_history IS NOT NULL AND days_indoors IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'family_history' AS column_a, 'growing_stress' AS column_b, CAST(family_history AS INTEGER) AS a, CAST(growing_stress AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE family_history IS NOT NULL AND growing_stress IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'family_history' AS column_a, 'changes_habits' AS column_b, CAST(family_history AS INTEGER) AS a, CAST(changes_habits AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE family_history IS NOT NULL AND changes_habits IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'family_history' AS column_a, 'mental_health_history' AS column_b, CAST(family_history AS INTEGER) AS a, CAST(mental_health_history AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE family_history IS NOT NULL AND mental_health_history IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'family_history' AS column_a, 'mood_swings' AS column_b, CAST(family_history AS INTEGER) AS a, CAST(mood_swings AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE family_history IS NOT NULL AND mood_swings IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'family_history' AS column_a, 'coping_struggles' AS column_b, CAST(family_history AS INTEGER) AS a, CAST(coping_struggles AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE family_history IS NOT NULL AND coping_struggles IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'family_history' AS column_a, 'work_interest' AS column_b, CAST(family_history AS INTEGER) AS a, CAST(work_interest AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE family_history IS NOT NULL AND work_interest IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'family_history' AS column_a, 'social_weakness' AS column_b, CAST(family_history AS INTEGER) AS a, CAST(social_weakness AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE family_history IS NOT NULL AND social_weakness IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'family_history' AS column_a, 'mental_health_interview' AS column_b, CAST(family_history AS INTEGER) AS a, CAST(mental_health_interview AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE family_history IS NOT NULL AND mental_health_interview IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'family_history' AS column_a, 'care_options' AS column_b, CAST(family_history AS INTEGER) AS a, CAST(care_options AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE family_history IS NOT NULL AND care_options IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'treatment' AS column_a, 'days_indoors' AS column_b, CAST(treatment AS INTEGER) AS a, CAST(days_indoors AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE treatment IS NOT NULL AND days_indoors IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'treatment' AS column_a, 'growing_stress' AS column_b, CAST(treatment AS INTEGER) AS a, CAST(growing_stress AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE treatment IS NOT NULL AND growing_stress IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'treatment' AS column_a, 'changes_habits' AS column_b, CAST(treatment AS INTEGER) AS a, CAST(changes_habits AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE treatment IS NOT NULL AND changes_habits IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'treatment' AS column_a, 'mental_health_history' AS column_b, CAST(treatment AS INTEGER) AS a, CAST(mental_health_history AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE treatment IS NOT NULL AND mental_health_history IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'treatment' AS column_a, 'mood_swings' AS column_b, CAST(treatment AS INTEGER) AS a, CAST(mood_swings AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE treatment IS NOT NULL AND mood_swings IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'treatment' AS column_a, 'coping_struggles' AS column_b, CAST(treatment AS INTEGER) AS a, CAST(coping_struggles AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE treatment IS NOT NULL AND coping_struggles IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'treatment' AS column_a, 'work_interest' AS column_b, CAST(treatment AS INTEGER) AS a, CAST(work_interest AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE treatment IS NOT NULL AND work_interest IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'treatment' AS column_a, 'social_weakness' AS column_b, CAST(treatment AS INTEGER) AS a, CAST(social_weakness AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE treatment IS NOT NULL AND social_weakness IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'treatment' AS column_a, 'mental_health_interview' AS column_b, CAST(treatment AS INTEGER) AS a, CAST(mental_health_interview AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE treatment IS NOT NULL AND mental_health_interview IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'treatment' AS column_a, 'care_options' AS column_b, CAST(treatment AS INTEGER) AS a, CAST(care_options AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE treatment IS NOT NULL AND care_options IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'days_indoors' AS column_a, 'growing_stress' AS column_b, CAST(days_indoors AS INTEGER) AS a, CAST(growing_stress AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE days_indoors IS NOT NULL AND growing_stress IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'days_indoors' AS column_a, 'changes_habits' AS column_b, CAST(days_indoors AS INTEGER) AS a, CAST(changes_habits AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE days_indoors IS NOT NULL AND changes_habits IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'days_indoors' AS column_a, 'mental_health_history' AS column_b, CAST(days_indoors AS INTEGER) AS a, CAST(mental_health_history AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE days_indoors IS NOT NULL AND mental_health_history IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'days_indoors' AS column_a, 'mood_swings' AS column_b, CAST(days_indoors AS INTEGER) AS a, CAST(mood_swings AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE days_indoors IS NOT NULL AND mood_swings IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'days_indoors' AS column_a, 'coping_struggles' AS column_b, CAST(days_indoors AS INTEGER) AS a, CAST(coping_struggles AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE days_indoors IS NOT NULL AND coping_struggles IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'days_indoors' AS column_a, 'work_interest' AS column_b, CAST(days_indoors AS INTEGER) AS a, CAST(work_interest AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE days_indoors IS NOT NULL AND work_interest IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'days_indoors' AS column_a, 'social_weakness' AS column_b, CAST(days_indoors AS INTEGER) AS a, CAST(social_weakness AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE days_indoors IS NOT NULL AND social_weakness IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'days_indoors' AS column_a, 'mental_health_interview' AS column_b, CAST(days_indoors AS INTEGER) AS a, CAST(mental_health_interview AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE days_indoors IS NOT NULL AND mental_health_interview IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'days_indoors' AS column_a, 'care_options' AS column_b, CAST(days_indoors AS INTEGER) AS a, CAST(care_options AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE days_indoors IS NOT NULL AND care_options IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'growing_stress' AS column_a, 'changes_habits' AS column_b, CAST(growing_stress AS INTEGER) AS a, CAST(changes_habits AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE growing_stress IS NOT NULL AND changes_habits IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'growing_stress' AS column_a, 'mental_health_history' AS column_b, CAST(growing_stress AS INTEGER) AS a, CAST(mental_health_history AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE growing_stress IS NOT NULL AND mental_health_history IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'growing_stress' AS column_a, 'mood_swings' AS column_b, CAST(growing_stress AS INTEGER) AS a, CAST(mood_swings AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE growing_stress IS NOT NULL AND mood_swings IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'growing_stress' AS column_a, 'coping_struggles' AS column_b, CAST(growing_stress AS INTEGER) AS a, CAST(coping_struggles AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE growing_stress IS NOT NULL AND coping_struggles IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'growing_stress' AS column_a, 'work_interest' AS column_b, CAST(growing_stress AS INTEGER) AS a, CAST(work_interest AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE growing_stress IS NOT NULL AND work_interest IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'growing_stress' AS column_a, 'social_weakness' AS column_b, CAST(growing_stress AS INTEGER) AS a, CAST(social_weakness AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE growing_stress IS NOT NULL AND social_weakness IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'growing_stress' AS column_a, 'mental_health_interview' AS column_b, CAST(growing_stress AS INTEGER) AS a, CAST(mental_health_interview AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE growing_stress IS NOT NULL AND mental_health_interview IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'growing_stress' AS column_a, 'care_options' AS column_b, CAST(growing_stress AS INTEGER) AS a, CAST(care_options AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE growing_stress IS NOT NULL AND care_options IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'changes_habits' AS column_a, 'mental_health_history' AS column_b, CAST(changes_habits AS INTEGER) AS a, CAST(mental_health_history AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE changes_habits IS NOT NULL AND mental_health_history IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'changes_habits' AS column_a, 'mood_swings' AS column_b, CAST(changes_habits AS INTEGER) AS a, CAST(mood_swings AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE changes_habits IS NOT NULL AND mood_swings IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'changes_habits' AS column_a, 'coping_struggles' AS column_b, CAST(changes_habits AS INTEGER) AS a, CAST(coping_struggles AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE changes_habits IS NOT NULL AND coping_struggles IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'changes_habits' AS column_a, 'work_interest' AS column_b, CAST(changes_habits AS INTEGER) AS a, CAST(work_interest AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE changes_habits IS NOT NULL AND work_interest IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'changes_habits' AS column_a, 'social_weakness' AS column_b, CAST(changes_habits AS INTEGER) AS a, CAST(social_weakness AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE changes_habits IS NOT NULL AND social_weakness IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'changes_habits' AS column_a, 'mental_health_interview' AS column_b, CAST(changes_habits AS INTEGER) AS a, CAST(mental_health_interview AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE changes_habits IS NOT NULL AND mental_health_interview IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'changes_habits' AS column_a, 'care_options' AS column_b, CAST(changes_habits AS INTEGER) AS a, CAST(care_options AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE changes_habits IS NOT NULL AND care_options IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'mental_health_history' AS column_a, 'mood_swings' AS column_b, CAST(mental_health_history AS INTEGER) AS a, CAST(mood_swings AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE mental_health_history IS NOT NULL AND mood_swings IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'mental_health_history' AS column_a, 'coping_struggles' AS column_b, CAST(mental_health_history AS INTEGER) AS a, CAST(coping_struggles AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE mental_health_history IS NOT NULL AND coping_struggles IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'mental_health_history' AS column_a, 'work_interest' AS column_b, CAST(mental_health_history AS INTEGER) AS a, CAST(work_interest AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE mental_health_history IS NOT NULL AND work_interest IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'mental_health_history' AS column_a, 'social_weakness' AS column_b, CAST(mental_health_history AS INTEGER) AS a, CAST(social_weakness AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE mental_health_history IS NOT NULL AND social_weakness IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'mental_health_history' AS column_a, 'mental_health_interview' AS column_b, CAST(mental_health_history AS INTEGER) AS a, CAST(mental_health_interview AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE mental_health_history IS NOT NULL AND mental_health_interview IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'mental_health_history' AS column_a, 'care_options' AS column_b, CAST(mental_health_history AS INTEGER) AS a, CAST(care_options AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE mental_health_history IS NOT NULL AND care_options IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'mood_swings' AS column_a, 'coping_struggles' AS column_b, CAST(mood_swings AS INTEGER) AS a, CAST(coping_struggles AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE mood_swings IS NOT NULL AND coping_struggles IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'mood_swings' AS column_a, 'work_interest' AS column_b, CAST(mood_swings AS INTEGER) AS a, CAST(work_interest AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE mood_swings IS NOT NULL AND work_interest IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'mood_swings' AS column_a, 'social_weakness' AS column_b, CAST(mood_swings AS INTEGER) AS a, CAST(social_weakness AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE mood_swings IS NOT NULL AND social_weakness IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'mood_swings' AS column_a, 'mental_health_interview' AS column_b, CAST(mood_swings AS INTEGER) AS a, CAST(mental_health_interview AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE mood_swings IS NOT NULL AND mental_health_interview IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'mood_swings' AS column_a, 'care_options' AS column_b, CAST(mood_swings AS INTEGER) AS a, CAST(care_options AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE mood_swings IS NOT NULL AND care_options IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'coping_struggles' AS column_a, 'work_interest' AS column_b, CAST(coping_struggles AS INTEGER) AS a, CAST(work_interest AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE coping_struggles IS NOT NULL AND work_interest IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'coping_struggles' AS column_a, 'social_weakness' AS column_b, CAST(coping_struggles AS INTEGER) AS a, CAST(social_weakness AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE coping_struggles IS NOT NULL AND social_weakness IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'coping_struggles' AS column_a, 'mental_health_interview' AS column_b, CAST(coping_struggles AS INTEGER) AS a, CAST(mental_health_interview AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE coping_struggles IS NOT NULL AND mental_health_interview IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'coping_struggles' AS column_a, 'care_options' AS column_b, CAST(coping_struggles AS INTEGER) AS a, CAST(care_options AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE coping_struggles IS NOT NULL AND care_options IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'work_interest' AS column_a, 'social_weakness' AS column_b, CAST(work_interest AS INTEGER) AS a, CAST(social_weakness AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE work_interest IS NOT NULL AND social_weakness IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'work_interest' AS column_a, 'mental_health_interview' AS column_b, CAST(work_interest AS INTEGER) AS a, CAST(mental_health_interview AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE work_interest IS NOT NULL AND mental_health_interview IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'work_interest' AS column_a, 'care_options' AS column_b, CAST(work_interest AS INTEGER) AS a, CAST(care_options AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE work_interest IS NOT NULL AND care_options IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'social_weakness' AS column_a, 'mental_health_interview' AS column_b, CAST(social_weakness AS INTEGER) AS a, CAST(mental_health_interview AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE social_weakness IS NOT NULL AND mental_health_interview IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'social_weakness' AS column_a, 'care_options' AS column_b, CAST(social_weakness AS INTEGER) AS a, CAST(care_options AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE social_weakness IS NOT NULL AND care_options IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'mental_health_interview' AS column_a, 'care_options' AS column_b, CAST(mental_health_interview AS INTEGER) AS a, CAST(care_options AS INTEGER) AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE mental_health_interview IS NOT NULL AND care_options IS NOT NULL GROUP BY ALL),
rt AS (SELECT column_a, column_b, a, sum(o) AS r FROM cells GROUP BY ALL),
ct AS (SELECT column_a, column_b, b, sum(o) AS c FROM cells GROUP BY ALL),
rm AS (SELECT column_a, column_b, count(*) AS nr, product(r) AS pr, sum(r) AS n FROM rt GROUP BY ALL),
cm AS (SELECT column_a, column_b, count(*) AS nc, product(c) AS pc FROM ct GROUP BY ALL),
ex AS (
  SELECT x.column_a, x.column_b, x.o, rt.r * ct.c / rm.n AS e, rm.n, rm.nr, rm.pr, cm.nc, cm.pc
  FROM cells x JOIN rt ON x.column_a = rt.column_a AND x.column_b = rt.column_b AND x.a = rt.a JOIN ct ON x.column_a = ct.column_a AND x.column_b = ct.column_b AND x.b = ct.b
  JOIN rm ON x.column_a = rm.column_a AND x.column_b = rm.column_b JOIN cm ON x.column_a = cm.column_a AND x.column_b = cm.column_b
),
agg AS (
  SELECT column_a, column_b, any_value(n) AS n, any_value(nr) AS nr, any_value(nc) AS nc, any_value(pr) AS pr, any_value(pc) AS pc,
    sum((o - e) ^ 2 / e) AS obs_terms, sum(e) AS obs_e, max(abs(o - e)) AS dev
  FROM ex GROUP BY ALL
),
tst AS (
  SELECT column_a, column_b, CAST(n AS BIGINT) AS n, CAST((nr - 1) * (nc - 1) AS INTEGER) AS dof, nr AS la, nc AS lb,
    CASE WHEN (nr - 1) * (nc - 1) = 0 THEN 0.0
         WHEN (nr - 1) * (nc - 1) = 1 AND TRUE THEN n ^ 3 * greatest(dev - 0.5, 0.0) ^ 2 / (pr * pc)
         ELSE obs_terms + greatest(n - obs_e, 0.0) END AS chi2
  FROM agg
)
SELECT column_a, column_b, n, chi2, dof, (CASE WHEN dof <= 0 OR chi2 <= 0 THEN 1.0 WHEN chi2 / 2 > 1500 THEN 0.0 ELSE greatest(0.0, 1 - (SELECT sum(exp((dof / 2.0 + r.range) * ln(chi2 / 2.0) - chi2 / 2.0 - lgamma(dof / 2.0 + r.range + 1))) FROM range(2000) r)) END) AS p_value FROM tst
