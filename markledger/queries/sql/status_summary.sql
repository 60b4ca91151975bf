SELECT cohort_id, "view", status, gender, community, sum(counted)::BIGINT AS "count"
FROM (
    SELECT cohort_id, status, counted,
        unnest([
            'Status totals', 'Status by gender', 'Status by community',
            'Status by gender & community'
        ]) AS "view",
        unnest(['All', s.gender, 'All', s.gender]) AS gender,
        unnest(['All', 'All', s.community, s.community]) AS community
    FROM status_with_biodata s
)
GROUP BY ALL
