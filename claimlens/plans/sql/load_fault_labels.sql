SELECT claim_id, injected_error, is_preventable FROM fault_labels
