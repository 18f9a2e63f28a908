SELECT l.* FROM timed_logs l JOIN resume_heights USING (contract_id) WHERE output_height > resume_height
