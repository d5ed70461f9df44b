SELECT * FROM comment_sentiments
