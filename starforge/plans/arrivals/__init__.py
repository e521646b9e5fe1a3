"""Border arrivals: decoding, cleaning, city demographics and the arrivals star."""
