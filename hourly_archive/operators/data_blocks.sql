SELECT page_id, block FROM blocks WHERE block IS NOT NULL
