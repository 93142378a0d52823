-- Loading the latest saved version gives back the updated filter.
SELECT * FROM ({bloom_add})
