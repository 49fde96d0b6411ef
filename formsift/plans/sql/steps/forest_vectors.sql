SELECT row_id, label, list_transform(features, lambda value, i: if(i = 3, q4_plain_avg, coalesce(value, 0))) AS features
FROM $response_features JOIN $parse_prices USING (row_id)
