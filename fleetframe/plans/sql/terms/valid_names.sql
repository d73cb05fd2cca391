-- The texts that are image names.
SELECT * EXCLUDE (error_reason) FROM image_names WHERE error_reason IS NULL
