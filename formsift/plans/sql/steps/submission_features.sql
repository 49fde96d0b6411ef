WITH responses AS $submitted_forms
SELECT * FROM $response_features
