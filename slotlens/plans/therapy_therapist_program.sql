WITH program_votes AS (
  SELECT p.name AS therapist,
    COUNT(*) FILTER (WHERE a.program = 'mental_health') AS mh_appts,
    COUNT(*) FILTER (WHERE a.program = 'sexual_health') AS sh_appts
  FROM appointments a JOIN providers p ON p.id = a.provider_id AND p.is_therapist = 1
  WHERE a.deleted_at IS NULL AND a.type_id = 5 AND a.start_time + INTERVAL 330 MINUTE >= TIMESTAMP '2024-03-05 00:00:00'
  GROUP BY p.name
)
SELECT therapist, mh_appts, sh_appts, CASE WHEN mh_appts > sh_appts THEN 'MH' ELSE 'SH' END AS label FROM program_votes
