SELECT (row_number() OVER ranking)::INTEGER AS place, feature_index, name, question, importance,
    sum(importance) OVER ranking AS cumulative_importance
FROM $forest_importances
WINDOW ranking AS (ORDER BY round(importance, 9) DESC, feature_index)
QUALIFY place <= 10
