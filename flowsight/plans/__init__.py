"""Jobs built from the operators: training, scoring, capture pipelines, model store."""
