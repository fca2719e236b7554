-- One member per valid employee at the end of 2011, numbered by id, and the unknown member.
SELECT row_number() OVER (ORDER BY employee_id) AS employee_sk, employee_id, full_name, gender, category,
       employment_date, education_level,
       if(year(birth_date) <= 2011, 2011 - year(birth_date), NULL)::INT AS age,
       birth_date,
       if(year(employment_date) <= 2011, 2011 - year(employment_date), NULL)::INT AS tenure_years,
       CASE WHEN age < 30 THEN 'Under 30' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49'
            WHEN age >= 50 THEN '50+' END AS age_band
FROM (
    SELECT * FROM (
        SELECT * EXCLUDE (employment_date, birth_date),
               TRY_CAST(regexp_extract(COLUMNS('.*_date'), '^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?$') AS TIMESTAMP)::DATE
                   AS "\0"
        FROM (SELECT nullif(trim(COLUMNS(*), ' '), '') AS "\0" FROM employees)
    )
    WHERE employee_id <> '536871149' AND length(full_name) <= 100 AND coalesce(length(gender), 0) <= 10
      AND greatest(length(employee_id), length(category), length(education_level)) <= 50
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY full_name, category, employment_date, birth_date, education_level, gender
    ) = 1
)
UNION ALL
SELECT -1, '536871149', 'N/A', 'N/A', 'N/A', NULL, 'N/A', NULL, NULL, NULL, 'N/A'
