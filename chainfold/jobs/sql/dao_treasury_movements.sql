FROM treasury
