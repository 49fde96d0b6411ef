SELECT score_id, probabilities, predicted_index, predicted FROM $logged_predictions
