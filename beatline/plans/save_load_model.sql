-- Every stored tensor exactly as saved, with its value count.
SELECT DISTINCT model_id, tensor, shape, "values", CAST(len("values") AS INTEGER) AS n_values FROM model_weights
