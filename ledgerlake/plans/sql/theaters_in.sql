-- Theater documents whose address is in city Bramport and state NX.
SELECT _id, theaterId, location FROM cinemas
WHERE location.address.city = 'Bramport' AND location.address.state = 'NX'
