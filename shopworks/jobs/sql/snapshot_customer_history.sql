SELECT * FROM load_history
