SELECT * FROM response_times
