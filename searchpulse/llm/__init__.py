"""Training-data operators: near-duplicates, quality, language, packing, URL trust,
decontamination, toxicity, fingerprints, licences and language-model scores."""
