-- normalize_annotations: independent DuckDB statement of the same result.
SELECT coalesce(dataset_id, '') AS dataset_id, coalesce(name, '') AS name, coalesce(description, '') AS description, coalesce(variable_type, '') AS variable_type, coalesce(coding, '') AS coding, coalesce(answer_categories, '') AS answer_categories, coalesce(details, '') AS details, coalesce(labels, '') AS labels, coalesce(transformation, '') AS transformation, coalesce(source, '') AS source, coalesce(assessment_type, '') AS assessment_type, coalesce(construct, '') AS construct, coalesce(comments, '') AS comments FROM coding_sheet
