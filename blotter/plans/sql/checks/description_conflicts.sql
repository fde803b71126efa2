SELECT dimension, code, count(*) AS variants, sum(votes)::BIGINT AS code_rows,
       max(description) FILTER (place = 1) AS winner, max(votes) AS winner_rows,
       max(description) FILTER (place = 2) AS runner_up,
       max(votes) FILTER (place = 2) AS runner_up_rows, max(votes) / sum(votes) AS winner_share
FROM raw_votes
GROUP BY dimension, code
HAVING count(*) > 1
