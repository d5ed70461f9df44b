SELECT * FROM expertise
