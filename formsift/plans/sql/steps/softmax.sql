-- The rows of "outputs", with what their "logits" predict if they are three finite numbers.
SELECT *,
    if(len(logits) = 3 AND len(list_filter(logits, lambda logit: isfinite(logit))) = 3, logits, NULL) AS usable,
    list_transform(usable, lambda logit: exp(logit - list_max(logits))) AS odds,
    list_transform(odds, lambda share: share / list_sum(odds)) AS probabilities,
    (list_position(usable, list_max(usable)) - 1)::INTEGER AS predicted_index,
    ['Pizza', 'Shawarma', 'Sushi'][predicted_index + 1] AS predicted
FROM outputs
