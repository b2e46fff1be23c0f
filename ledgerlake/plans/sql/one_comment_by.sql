-- Text of the comment with the smallest _id by user 'Luhel Ripafebra', or 'No comments' without text.
SELECT COALESCE(text, 'No comments') AS text
FROM film_comments WHERE name = 'Luhel Ripafebra'
ORDER BY _id LIMIT 1
