WITH w AS (SELECT * FROM @week_appointments@ x)
SELECT provider_id, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(to_json(list(struct_pack(dt := strftime(dt, '%Y-%m-%d'), hr := hr, code := code, program := program,
                                status := status, n := n, mins := mins)
                    ORDER BY dt, hr, code, program, status)) AS VARCHAR) AS doc
FROM w GROUP BY provider_id
