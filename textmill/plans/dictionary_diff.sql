SELECT coalesce(o.term, n.term) AS term, o.term_id AS old_id, n.term_id AS new_id, o.df AS old_df, n.df AS new_df,
       CASE WHEN o.term IS NULL THEN 'added' WHEN n.term IS NULL THEN 'removed'
            WHEN o.term_id <> n.term_id THEN 'renumbered' ELSE 'df_changed' END AS change
FROM valid o FULL OUTER JOIN dictionary n ON o.term = n.term
WHERE o.term IS NULL OR n.term IS NULL OR o.term_id <> n.term_id OR o.df <> n.df
