SELECT * EXCLUDE (written_at, steps), len(steps)::INT AS n_steps FROM stored_journeys
