WITH inputs AS $network_matrix
SELECT * FROM $network_outputs
