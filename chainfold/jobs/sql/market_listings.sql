FROM listings
