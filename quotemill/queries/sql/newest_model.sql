-- uses: stored_models
SELECT model_id FROM stored_models ORDER BY uploaded_at DESC, model_id DESC LIMIT 1
