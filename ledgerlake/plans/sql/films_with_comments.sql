-- Each film with the array of its comments sorted by comment _id, empty when none.
SELECT f._id, f.title,
       COALESCE((SELECT list({'_id': c._id, 'name': c.name, 'text': c.text, 'date': c.date} ORDER BY c._id)
                 FROM film_comments c WHERE c.movie_id = f._id), []) AS comments
FROM films f
