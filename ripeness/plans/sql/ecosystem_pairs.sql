SELECT a.ecosystem AS ecosystem_a, b.ecosystem AS ecosystem_b
FROM ecosystems a JOIN ecosystems b ON a.ecosystem < b.ecosystem
