SELECT * FROM participation
