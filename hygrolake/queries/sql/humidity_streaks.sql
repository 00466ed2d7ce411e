SELECT * EXCLUDE (rank) FROM $ranked_streaks WHERE rank <= 50
