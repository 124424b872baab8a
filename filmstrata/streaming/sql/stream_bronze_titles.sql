FROM ${bronze_titles}
