SELECT * FROM build_quality_scores
