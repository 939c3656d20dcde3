SELECT * FROM $observations WHERE staged_at > mark AND length(source) <= 100 AND NOT held
