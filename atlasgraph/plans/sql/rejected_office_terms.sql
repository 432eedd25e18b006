-- uses: office_terms
SELECT source, company_id, officer_id, start_date, end_date,
       CASE WHEN start_date IS NOT NULL AND first_day IS NULL THEN 'unreadable start'
            WHEN end_date IS NOT NULL AND last_day IS NULL THEN 'unreadable end'
            ELSE 'reversed' END AS problem,
       count(*) AS n_rows
FROM office_terms
WHERE start_date IS NOT NULL AND first_day IS NULL OR end_date IS NOT NULL AND last_day IS NULL OR last_day < first_day
GROUP BY ALL
