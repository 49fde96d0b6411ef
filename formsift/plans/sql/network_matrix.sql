WITH vectors AS $response_features
SELECT row_id, features, label_index, one_hot FROM $scaled_vectors JOIN $index_labels USING (row_id)
