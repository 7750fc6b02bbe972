-- uses: indicator_job, newest_model
WITH input AS (
    SELECT *, (file_name, line_no) AS row_id, (FROM newest_model) AS model_id
    FROM indicator_job WHERE ${has_all_features}
)
SELECT * EXCLUDE (row_id, model_id, datatransformacao, fonte),
       datatransformacao AS prediction_date, datatransformacao, 'RandomForestPrediction' AS fonte
FROM (${with_prediction})
