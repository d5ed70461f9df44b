SELECT * FROM tag_months
