SELECT dimension, code, description, votes FROM raw_votes WHERE place = 1
